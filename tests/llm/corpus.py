"""Small synthetic corpora covering the edge cases that the operators must handle."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}
# Syllables for generating text in three synthetic languages.
SYLLABLES = {
    "north": "th er ing an ed st ou wh ly ea".split(),
    "south": "ción ado ll que ñ os ar ie ra mi".split(),
    "east": "ка ро ми ше ту ла вы но жи да".split(),
}
EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "\t\x0b\x0c\r", "one", "Two words", "1 2 3"]
EDGE_CASE_TEXTS += ["a\xa0b\u2003c\x1fd", "😀 İ ß K ſ", "\x00"]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    row text_key size source_size target taken pieces offset draw stretch shard epoch count digest content salt keep_id
    kept lines dropped n_lines n_dropped batch cut starts lengths n_words removed secrets owner overlaps contaminated
    component component_id n_shingles group seed score place host path rule verdict _block document own_text with.dot
""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def add_typos(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of doc_id, text and optionally lang and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


def generate_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Generate edge-case texts, one very long text, near-duplicates and texts with shared lines or passages."""
    footer = "All rights reserved by the club"
    passage = generate_text(rng, 70)
    page = generate_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        "la " * 40,
        "la " * 14,
        "la la",
        page,
        page.upper(),
    ]
    texts += [add_typos(rng, page, n_changes) for n_changes in (0, 1, 2, 3, 4, 8)]
    texts += [page.replace(" ", whitespace) for whitespace in ("  ", "\n", "\x0b")]
    for line in (
        footer,
        f" {footer.upper()}\r",
        f"{footer}\n{footer}",
        f"É{footer}",
        f"é{footer}",
        footer[:19],
    ):
        texts += [
            f"{generate_text(rng, 20, lang)}\n{line}\n{passage[: rng.randrange(600)]}"
            for lang in ("south", "east")
        ]
    rng.shuffle(texts)
    return texts


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_corpus(output_dir: Path) -> str:
    rng = random.Random(0)
    texts = generate_edge_case_texts(rng)
    ids = [-(2**63), *range(-3, len(texts) - 5), 2**63 - 1]
    sources = [None, "", "a", "É"]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": rng.choice([None, "north"]),
            "source": rng.choice(sources),
        }
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    hosts = [
        "example.net",
        "A.Example.NET",
        "net",
        "xnet",
        "example.com",
        "notexample.com",
        "b.org",
        "net:80",
        "É.net",
    ]
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/x",
        "/de/a?b#c",
        "/fr/\n",
        "?x=/en/",
        "#/de/",
        "/x://example.com/de/",
    ]
    urls = [
        None,
        "",
        "example.net/",
        "://",
        *(f"https://{host}{path}" for host in hosts for path in paths),
    ]
    return write_corpus(
        output_dir,
        documents=docs,
        pages=[
            {"page_id": page_id, "url": url} for page_id, url in enumerate(urls * 2)
        ],
        benchmark=[
            {"item_id": item_id, "text": text}
            for item_id, text in enumerate([*EDGE_CASE_TEXTS, "la " * 20])
        ],
        labels=[
            {"doc_id": doc_id, "toxic": rng.choice([None, 0, 1])} for doc_id in ids
        ],
    )


def load_duckdb_corpus(data_dir: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
