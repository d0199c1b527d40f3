"""Small test corpora. All credentials and personal identifiers in them are fake."""

import random
import re
import string
import zlib
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, get_sample_dir

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key score text_hash fingerprint component_id lang_pred held_out spans runs line position "
    "rank count length piece offset sequence_id n_words leads verdict stratum label toxic quality"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "12345 !!! ???",
    "x",
    "two words",
    "ÉCOLE École école İstanbul ß \u212a no\u00a0break\u0085",
    "😀😀 token='😀' 😀 Token : \"s3cr3t-Value\" 漢字 bob@example.org 😀 10.0.0.1",
    "nul\0byte \0 \0\0 <|endoftext|>  <|endoftext|> it's  two  spaces \n trailing ",
    "a" * 70_000,
    "7" * 9_000 + " @ " + "1.2." * 3_000,
    "the same five words again " * 3_000,
    "a line that is long enough to count\n" * 2_000,
)


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"


class Corpus(NamedTuple):
    """A corpus directory and the document and benchmark rows written to it."""

    folder: str
    docs: list[Document]
    benchmark: list[tuple]


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def write_corpus(
    data_dir: Path, docs: list[Document], benchmark: list, labels: list
) -> Corpus:
    """Write the three corpus tables, adding `CONFLICTING_COLUMNS` to `documents`."""

    def write_table(
        name: str, rows: Iterable[tuple], **column_types: pa.DataType
    ) -> None:
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )

    long_type, string_type = pa.int64(), pa.string()
    columns = dict(
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    doc_rows = [(*doc, None, len(doc.text or ""), *CONFLICTING_COLUMNS) for doc in docs]
    write_table(
        "documents",
        doc_rows,
        **columns,
        **dict.fromkeys(CONFLICTING_COLUMNS, string_type),
    )
    write_table("benchmark", benchmark, item_id=long_type, text=string_type)
    write_table(
        "labels", labels, doc_id=long_type, quality=pa.int32(), toxic=pa.int32()
    )
    return Corpus(str(data_dir), docs, benchmark)


def write_edge_case_corpus(data_dir: Path) -> Corpus:
    """Write the smallest sample plus edge-case texts, null and duplicate ids, and duplicate rows."""
    docs = [
        Document(*row)
        for row in read_sample_rows("sf0.001", "documents", *Document._fields)
    ]
    docs += [Document(1000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        docs[3],
        docs[3],
        docs[4]._replace(lang=None),
        docs[5]._replace(text=docs[6].text),
    ]
    docs += [
        Document(None, text) for text in (None, None, docs[7].text, random_text(1, 40))
    ]
    docs += [
        Document(-1, random_text(2, 40)),
        Document(2**63 - 1, random_text(2, 40).upper()),
    ]

    benchmark = read_sample_rows("sf0.001", "benchmark", "item_id", "text")
    benchmark += [
        benchmark[0],
        (900, None),
        (901, "?!"),
        (None, "two WORDS"),
        (1000, "École"),
    ]
    benchmark += [(99, "the same five words again " * 3), (1001, "again, the same")]
    labels = read_sample_rows("sf0.001", "labels", "doc_id", "quality", "toxic")
    labels += [
        labels[0],
        (None, 1, 1),
        (3, None, None),
        (5, 0, 1),
        (5, 1, 0),
        (1000, 1, 1),
    ]
    return write_corpus(data_dir, docs, benchmark, labels)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def random_text(seed: int, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate `n_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int | None, fold: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == fold


def span_summary(spans: list[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Return the span count per kind and a digest of all spans, in the span report format."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    return (
        *(sum(span[0] == kind for span in spans) for kind in kinds),
        sha256_hex(serialized),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
