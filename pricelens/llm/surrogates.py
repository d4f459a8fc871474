"""Replace personal data in documents with keyed surrogates of the same form.

A surrogate is a permutation of the original: each character moves within its
class (digits, vowels, consonants of one script), each known given name within
the names of its gender and script, under a secret key.  Permutations never
give two originals one surrogate, so distinct people stay distinct; and the
same original has the same surrogate in every document, without any shared
table.  Values are permuted again while a check fails (card numbers keep their
checksum's validity, public addresses stay public), and no value stays as it was.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.tables import in_slices, read_table, returning_memory

#: Spark setting that holds the secret key. Whoever knows the key can trace surrogates back.
KEY_SETTING = "spark.pricelens.surrogateKey"

CHARACTER_CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåæèéêëìíîïòóôõöøùúûü",
    "çñßðþýÿ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)

#: Common given names by gender and script.
GIVEN_NAMES = (
    "Mary Anna Emma Laura Julia Sarah Linda Susan Maria Elena Sofia Claire Marie Sophie Camille Petra Sabine Ursula Carmen Lucia",
    "John James David Peter Thomas Michael Robert William Daniel Paul Pierre Jean Louis Hans Klaus Jürgen Stefan Carlos Miguel Javier",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел",
)

#: Forms of address after which a capitalised word is a surname or given name.
HONORIFICS = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split()

#: What may stand between two digits of a phone number, as in +44 (0)20 7946-0958.
_GAP = r"\)?[ \u00a0./-]?\(?"

#: Phone numbers of 8 to 15 digits with a country code; with a leading 0, unless they are dates; and those of other lengths of groups.
_PHONES = (
    rf"(?<!\d)\+1(?:{_GAP}\d){{10}}(?!\d)",
    rf"(?:(?<!\d)\+|(?<![\w.,+-])00)[1-9](?:{_GAP}\d){{7,14}}(?![\d:])",
    rf"(?<![\w.,+-])(?<!\d[:/])(?!\d\d[ ./-]\d\d?[ ./-](?:19|20)\d\d(?!\d))\(?0[1-9](?:{_GAP}\d){{6,13}}(?![\w:])",
    r"(?<![\w.,+-])[6-9]\d(?:\d[ .-]\d\d|[ .-]\d{3})[ .-]\d\d[ .-]\d\d(?![ .-]?\d)",
    r"(?<![\d.,])(?:\(\d{2,4}\)[ .-]?|\d{3,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)",
)
#: Country codes of one and two digits; all others have three.
_SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")

PATTERNS = {
    "email": r"[^\s@<>()\[\],;:\"'|]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "id_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.,])(?!00[1-9](?:[ -]?\d){7,12}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?![\d])",
    "phone": "|".join(_PHONES),
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "credential": r"\b(?:A[KS]IA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9]{20,})\b",
}
#: Values assigned to names such as token or api_key: quoted ones, and long ones with several digits without quotes.
_SECRET = re.compile(
    r"(?:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|(?:api|access|private|auth)[_-]?key)[\w-]*[\"'`]?\]?(?:\s*:\s*\w+)?\s*(?::=|=>|[:=])\s*"
    r"(?:(?P<quote>[\"'`])(?=[^\s\"'`]{16}|[^\s\"'`]*\d)(?P<quoted>[^\s\"'`]{8,})(?P=quote)|(?P<plain>(?=(?:[A-Za-z+/_=-]*\d){4})[A-Za-z0-9+/_=-]{20,}+)(?![(.\[]))",
    re.IGNORECASE,
)
#: Every name that _SECRET knows holds one of these.
_SECRET_NAMES = ("token", "secret", "passw", "passphrase", "pwd", "credential", "key")
_HEX = re.compile(r"(?=.*[a-f])[0-9a-f]+|(?=.*[A-F])[0-9A-F]+")
_NUMBERS = re.compile("|".join(f"(?P<{k}>{PATTERNS[k]})" for k in ("ip", "id_number", "card", "phone")))
_EMAIL = re.compile(PATTERNS["email"])
_CODES = re.compile("|".join(f"(?P<{k}>{PATTERNS[k]})" for k in ("account", "credential")))
_CREDENTIAL = re.compile(PATTERNS["credential"])
_CAPITALS = re.compile(r"\b[^\W\d_a-zà-ÿа-я][^\W\d_]*\.?(?:[ ][^\W\d_a-zà-ÿа-я][^\W\d_]+)+")

#: Endings of Slavic surnames, which tell the gender.
_ENDINGS = re.compile(r"(?<=..)(?:[оеё]ва|[иы]на|[сц]кая|[оеё]в|[иы]н|[сц]кий)$")


def _ending(name: str) -> str:
    """The part of a surname that its surrogate keeps."""
    found = _ENDINGS.search(name)
    return found[0] if found else ""


_DIGIT = re.compile(r"[0-9]")

_CLASS_OF = {c: chars for chars in CHARACTER_CLASSES for c in chars}
_NAMES_OF = {name: tuple(names.split()) for names in GIVEN_NAMES for name in names.split()}
_LISTED = re.compile(rf"\b(?:{'|'.join(_NAMES_OF)})\b")


def has_valid_checksum(number: str) -> bool:
    """Whether a card number's digits pass the Luhn check."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


class Surrogates:
    """Keyed surrogates for one secret key."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()
        self.replace = lru_cache(100_000)(self._replace)

    def _mixed(self, kind: str, numbers: tuple[int, ...], sizes: tuple[int, ...]) -> tuple[int, ...]:
        """A keyed permutation of number sequences below ``sizes`` (a Feistel network)."""
        out, halves = list(numbers), (range(0, len(numbers), 2), range(1, len(numbers), 2))
        for step in range(8):
            fixed, moved = halves[step % 2], halves[1 - step % 2]
            seed = f"{kind} {step} {sizes} {[out[i] for i in fixed]}".encode()
            for k, i in enumerate(moved):
                draw = blake2b(seed + k.to_bytes(4, "big"), digest_size=8, key=self.key).digest()
                out[i] = (out[i] + int.from_bytes(draw, "big")) % sizes[i]
        return tuple(out)

    def permute(self, kind: str, numbers: tuple[int, ...], sizes: tuple[int, ...], group: Callable = lambda numbers: None) -> tuple[int, ...]:
        """A permutation within each ``group`` of sequences, which moves every sequence that is not alone in it."""

        def mixed(x: tuple[int, ...]) -> tuple[int, ...]:
            y = self._mixed(kind, x, sizes)
            while group(y) != group(x):
                y = self._mixed(kind, y, sizes)
            return y

        def turned(x: tuple[int, ...], by: int) -> tuple[int, ...]:
            y = x
            while True:
                carry, digits = by, list(y)
                for i in reversed(range(len(digits))):
                    carry, digits[i] = divmod(digits[i] + carry, sizes[i])
                    if not carry:
                        break
                y = tuple(digits)
                if group(y) == group(x):
                    return y

        y = mixed(numbers)
        if y == numbers:
            return turned(numbers, 1)
        # A value that stayed took the place after its own; who would get that place gets the one left free.
        while mixed(before := turned(y, -1)) == before:
            y = before
        return y

    def _text(self, kind: str, text: str, keep: int = 0, group: Callable[[str], object] = lambda text: None) -> str:
        """Permute the characters after the first ``keep`` that belong to a class; upper case stays upper."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
        places = [i for i, c in enumerate(lower) if i >= keep and c in _CLASS_OF]
        if not places:
            return text
        classes = [_CLASS_OF[lower[i]] for i in places]

        def written(numbers: tuple[int, ...]) -> str:
            out = list(text)
            for i, chars, n in zip(places, classes, numbers, strict=True):
                out[i] = chars[n].upper() if text[i] != lower[i] else chars[n]
            return "".join(out)

        numbers = tuple(chars.index(lower[i]) for i, chars in zip(places, classes, strict=True))
        return written(self.permute(kind, numbers, tuple(map(len, classes)), lambda x: group(written(x))))

    def _replace(self, kind: str, value: str) -> str:
        """The surrogate of one entity."""
        if kind == "ip":
            octets = tuple(map(int, value.split(".")))
            return ".".join(map(str, self.permute(kind, octets, (256,) * 4, lambda x: IPv4Address(bytes(x)).is_global)))
        if kind == "email":
            local, _, domain = value.rpartition("@")
            labels = domain.split(".")
            return f"{self._text(kind, local)}@{'.'.join([*(self._text('host', x) for x in labels[:-1]), labels[-1]])}"
        if kind == "phone":
            # What precedes the area code stays, so a number has one surrogate with and without its country code.
            digits = [i for i, c in enumerate(value) if c.isdigit()]
            number, at = "".join(value[i] for i in digits), 0
            if "+" in value or number.startswith("00"):
                at = 0 if "+" in value else 2
                code = _SHORT_CODES.match(number, at)
                at = code.end() if code else at + 3
            keep = digits[at + (number[at] == "0")]
            return self._text(kind, value, keep, lambda x: x[keep] == "0")
        if kind == "card":
            return self._text(kind, value, group=has_valid_checksum)
        if kind in ("given_name", "surname") and value in _NAMES_OF:
            # Some given names are surnames, too. One permutation serves both, so that no two people of a text become one.
            names = _NAMES_OF[value]
            return names[self.permute(names[0], (names.index(value),), (len(names),))[0]]
        if kind in ("given_name", "surname"):
            ending = _ending(value)
            return self._text(kind, value.removesuffix(ending), group=lambda x: (x + ending in _NAMES_OF, _ending(x + ending))) + ending
        if kind == "credential" and not _CREDENTIAL.match(value):
            return self._secret(value)
        return self._text(kind, value, keep=4)

    def _secret(self, value: str) -> str:
        """A secret without a known prefix moves whole; hexadecimal digits stay such."""
        if not _HEX.fullmatch(value):
            return self._text("secret", value)
        # With a letter at least, so that the new value is recognisably hexadecimal, too.
        numbers = self.permute("hex", tuple(int(c, 16) for c in value), (16,) * len(value), lambda x: max(x) > 9)
        new = "".join(f"{n:x}" for n in numbers)
        return new if value == value.lower() else new.upper()

    def _people(self, text: str) -> list[tuple[int, int, str, str]]:
        found, names = [], {}
        for run in _CAPITALS.finditer(text):
            words = [(m.start() + run.start(), m[0]) for m in re.finditer(r"[^\s.]+", run[0])]
            k = 0
            while k < len(words):
                titled = words[k][1] in HONORIFICS
                k += titled
                if k < len(words) and words[k][1] in _NAMES_OF and (titled or k + 1 < len(words)):
                    found.append((*words[k], "given_name"))
                    names.setdefault(words[k][1], "given_name")
                    k += 1
                    titled = True
                if titled and k < len(words):
                    found.append((*words[k], "surname"))
                    names.setdefault(words[k][1], "surname")
                k += 1
        if any(name in _NAMES_OF for name in names):
            # A surrogate could be the name of someone else in the text, who therefore gets another one as well.
            names = dict.fromkeys((m[0] for m in _LISTED.finditer(text)), "given_name") | names
        taken = {at for at, *_ in found}
        for name, kind in names.items():  # other mentions by one name alone
            found += [(m.start(), name, kind) for m in re.finditer(rf"\b{re.escape(name)}\b", text) if m.start() not in taken]
        return [(at, at + len(word), kind, word) for at, word, kind in found]

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and the kind, place in the new text and surrogate of each."""
        patterns = (_NUMBERS, _CODES) if _DIGIT.search(text) else ()
        lower = text.lower()
        assigned = _SECRET.finditer(text) if any(name in lower for name in _SECRET_NAMES) else ()
        found = [(*m.span(k), "credential", m[k]) for m in assigned for k in ("quoted", "plain") if m[k]]
        found += [(m.start(), m.end(), m.lastgroup, m[0]) for pattern in patterns for m in pattern.finditer(text)]
        if "@" in text:
            found += [(m.start(), m.end(), "email", m[0]) for m in _EMAIL.finditer(text)]
        found += self._people(text)
        parts, entities, done, length = [], [], 0, 0
        for start, end, kind, value in sorted(found, key=lambda x: (x[0], -x[1])):
            if start < done:
                continue
            new = self.replace(kind, value)
            length += start - done
            entities.append({"kind": kind, "start": length, "surrogate": new})
            parts += [text[done:start], new]
            done, length = end, length + len(new)
        return ("".join([*parts, text[done:]]), entities) if entities else (text, [])


_ENTITIES = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("surrogate", T.StringType())]))
_ARROW_ENTITIES = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("surrogate", pa.string())]))


def replace_personal_data(docs: DataFrame, key: str, report: str | None = None) -> DataFrame:
    """The same rows and columns with surrogates in ``text``.

    With ``report``, a column of that name lists the kind, place and surrogate
    of each replaced entity; the name must be new.  A null text stays null, and
    a text without personal data stays as it is.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in in_slices(batches):
            done = [(None, []) if text is None else surrogates.rewrite(text) for text in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            columns = [pa.array([text for text, _ in done], pa.string()) if i == at else column for i, column in enumerate(batch.columns)]
            names = batch.schema.names
            if report:
                columns, names = [*columns, pa.array([entities for _, entities in done], _ARROW_ENTITIES)], [*names, report]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([*source.schema.fields, *([T.StructField(report, _ENTITIES)] if report else [])])
    return source.mapInArrow(returning_memory(rewrite), schema)


def release_key(spark: SparkSession) -> str:
    """The secret key in the session's setting ``KEY_SETTING``; without it a new one, which nobody can use again."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, and what was replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = replace_personal_data(docs, release_key(spark), report="entities")
    return found.select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"), "entities")
