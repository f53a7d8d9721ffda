"""Builders for small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu é ß ñ".split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "a",
    "  two  spaces  ",
    "line\n\nbreaks\r\nand\n\n\nmore\n",
    "it's THEY'LL 'quoted' don't. 3.14, 1,000!",
    "no\u00a0break \u00a0 thin\u2009 \u2028line\u3000wide \x85next \x1c\x1f",
    "e\u0301 É İ ΟΔΟΣ ΟΔΟΣ. ǅ",
    "😀👍🏽 日本語のテキスト。\U0010ffff \ufeff\ufffd \x00",
    "<s> </s> <unk> <0x41> ▁marked▁▁word",
    "a\n\n<|endoftext|>  <|startoftext|>b <|ENDOFTEXT|>.<|endoftext",
    " " * 40 + "deep" + "-" * 70,
    "x" * 5000,
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences of 6 to 18 words, with occasional line breaks between them."""
    return "".join(
        " ".join(words(rng, rng.randint(6, 18))).capitalize()
        + rng.choice([". ", ". ", ". ", ".\n"])
        for _ in range(num_sentences)
    ).strip()


def make_fuzz_texts(count: int) -> list[str]:
    """Generate short random texts from characters and strings that exercise tokenizer boundary rules."""
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r.,'!<|>-sTe1é\u0301\u00a0\u2003\x1c▁Σ日😀",
        "the",
        "'s",
        "ing",
        "<|endoftext|>",
        "<s>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples.

    Each name in `clashing` is added as an extra column to test for column name collisions.
    """
    records = []
    for doc_id, text, *metadata in rows:
        lang, source = metadata or ("en", "web")
        records.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": source,
                "n_chars": len(text or ""),
            }
        )
    docs_df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    return docs_df.withColumns({name: F.lit("extra") for name in clashing})


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
