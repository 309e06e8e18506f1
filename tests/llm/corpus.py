"""Small test corpora. All texts are synthetic, and many are intentionally malformed."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import SPECS
from tests.helpers import arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "anomaly block bucket copies count cutoff digest document first good ids kept key length "
    "n_tokens n_words passages pivot position rank row score seed shard start target variant words"
).split()

_SYLLABLES = "an ble ed en er ha in ly nd on or ou re sh st th ti".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    """Generate ``num_words`` random words with punctuation and line breaks."""
    rng = random.Random(str(seed))
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=num_words)
    return "".join(
        word + sep for word, sep in zip(generate_words(num_words, seed), separators)
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "one",
    "  two  spaces   and three \n\n then lines \r\n",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}wide\x85next\x1cfile\x00nul",
    "It's we'll 'tis I'M they're'd ''s x's 12's '",
    "Ünï cödé İß 漢字かな 🙂🙃 e\N{COMBINING ACUTE ACCENT} \U0001e4d0 \N{REPLACEMENT CHARACTER}",
    "a<|endoftext|> b <|endoftext|><|endoftext|>\n<s></s><unk> <0x0A> <|endof",
    "▁marker ▁▁ a▁b▁",
    "same line\nsame line\n \n \nsame line \nsame line\r\n# * $ % & | < >",
    "a b c a b c a b x " * 30,
    "x" * 30_000,
    " " * 5_000 + "end",
    generate_text(110_000, "very long"),
]


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build an (id, text) DataFrame with extra columns that collide with internal column names."""
    return with_clashing_columns(make_df("doc_id long, text string", rows).coalesce(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("theirs")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, plus duplicate rows and rows with shared, null or extreme IDs."""
    extra = [
        (4, "one"),
        (4, "another"),
        (None, "no id"),
        (None, None),
        (-(2**63), "least id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def run_table_reference_sql(name: str, table: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(SPECS.statement(name)).to_arrow_table()
