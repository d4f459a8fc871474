"""What tasks hold, and what they leave behind in a Python worker that outlives them."""

import resource

import numpy as np
import pyarrow as pa

from pricelens.llm.near_duplicates import _only
from pricelens.llm.tables import in_slices, returning_memory


def _resident() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * resource.getpagesize()


def test_a_task_hands_freed_memory_back():
    kept = []

    def task(batches):
        for batch in batches:
            blocks = [np.ones(8000) for _ in range(3000)]
            kept.append(blocks[-1])  # the allocator returns nothing below it by itself
            del blocks
            yield batch

    before = _resident()
    assert len(list(returning_memory(task)(iter([pa.record_batch([pa.array([1])], ["x"])])))) == 1
    assert _resident() - before < 64 << 20


def test_slices_hold_all_rows_in_order():
    batches = [pa.record_batch([pa.array(range(n))], ["x"]) for n in (600, 0, 1)]
    slices = list(in_slices(iter(batches)))
    assert [s.num_rows for s in slices] == [256, 256, 88, 1]
    assert [x for s in slices for x in s["x"].to_pylist()] == [*range(600), 0]


def test_few_wanted_documents_are_found_without_moving_all_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    wanted = spark.createDataFrame([(7,), (7,), (9,), (99,)], "doc_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _only(docs, wanted)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in found.collect()) == [7, 9]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
