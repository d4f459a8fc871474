"""Every job against its reference SQL in DuckDB, on the table copy with nulls, replays and repeated keys."""

import re

import pytest

from pricelens.plans import duckdb_sql, jobs
from tests.support import data_dir, duckdb_rows, spark_rows
NUMBER = re.compile(r"-?(?:\d+\.?\d*(?:e[-+]?\d+)?|nan)")


def _numbers_read_back(rows):
    out = []
    for line_no, text in rows:
        nums = tuple(float(x) for x in NUMBER.findall(text.split(":", 1)[1]))
        out.append((line_no, NUMBER.sub("#", text), nums))
    return out


def _compare_text_numbers(actual, expected):
    a, e = sorted(_numbers_read_back(actual)), sorted(_numbers_read_back(expected))
    assert len(a) == len(e)
    for (la, ta, na), (le, te, ne) in zip(a, e):
        assert (la, ta) == (le, te)
        for x, y in zip(na, ne):
            assert x == pytest.approx(y, rel=1e-9, abs=1e-12, nan_ok=True)


def test_analysis_report_is_its_parts_in_order(spark):
    folder = data_dir("sf0.001")
    lines = sorted(spark_rows(jobs.analysis_report(spark, folder))[1])
    part = {k: sorted(duckdb_rows(duckdb_sql.QUERIES[k], folder)[1]) for k in
            ("outperformance_lines", "investment_lines", "dca_lines", "volatility_lines", "correlation_appendix")}
    expected = ["# Written Analysis", "## 1) Which asset outperformed Bitcoin across each time window?"]
    expected += [t for _, t in part["outperformance_lines"]]
    expected += ["", "## 2) Current worth of $1K invested in BTC one year ago"] + [t for _, t in part["investment_lines"]]
    expected += ["", "## 3) $100/month DCA into BTC (12 months) vs initial lump sum"] + [t for _, t in part["dca_lines"]]
    expected += ["", "Interpretation: lump sum usually wins in rising markets; DCA reduces timing risk.", ""]
    expected += ["## 4) Volatility: fiat currencies or Bitcoin?"] + [t for _, t in part["volatility_lines"]]
    expected += ["", "## Appendix: Correlation vs BTC (latest)"] + [t for _, t in part["correlation_appendix"]]
    assert [n for n, _ in lines] == list(range(1, len(expected) + 1))
    appendix_start = len(expected) - len(part["correlation_appendix"])
    assert [t for _, t in lines[:appendix_start]] == expected[:appendix_start]
    _compare_text_numbers(
        [(n, t) for n, t in lines[appendix_start:]],
        [(n + appendix_start, t) for n, t in part["correlation_appendix"]],
    )
