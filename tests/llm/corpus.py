"""Small test corpora. All texts are synthetic: random syllables and deliberately malformed text."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.runtime import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0d]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul no\xa0break wide　space next\x85line unit\x1fseparator",
    "emoji 🙂🙂 and a \x00 byte  twice  spaced \n\n lines\r\n",
]

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = "document row bytes spans rest place kept fingerprint size offset epoch vector a.b c`d".split()

_SYLLABLES = "an ber co dé el fi gor hu ix jo ka lü mo ne os pra qui ro sta tu ul vi wen yo zy".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random words with no repeated n-grams of a few words or more."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice("           \n") for word in words).rstrip()


def documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a documents DataFrame from ``texts``. ``doc_id``, ``lang`` and ``source`` can be overridden with lists."""
    texts = list(texts)
    columns = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    } | overrides
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        columns["doc_id"],
        texts,
        columns["lang"],
        columns["source"],
        lengths,
        strict=True,
    )
    return create_local_dataframe(spark, rows, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    )


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
