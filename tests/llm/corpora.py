"""Small corpora that the tests build. Every text, and every credential in one, is made up for the tests."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "spans",
    "size",
    "count",
    "score",
    "kept",
    "row",
    "words",
    "lines",
    "label",
    "owner",
    "mix_position",
    "a.b",
)
SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vé", "zü", "an", "or", "is")


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    random = Random(seed)
    words = [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize()
        for start in range(0, n_words, words_per_line)
    )


def edited(text: str, seed: int, n_edits: int = 1) -> str:
    random, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = random.randrange(len(words))
        words[position : position + random.randint(0, 1)] = [
            f"new{random.randrange(20)}"
        ] * random.randint(0, 1)
    return " ".join(words)


BENCHMARK_QUESTION = generate_text(900, 24, 24)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_QUESTION),
    (2, BENCHMARK_QUESTION),
    (10, BENCHMARK_QUESTION.upper()),
    (3, "Who's there?"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]


def edge_case_texts() -> list[str | None]:
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    return [
        *(generate_text(100 + i, 60 + i) for i in range(70)),
        *[base] * 8,
        *(edited(base, seed, 1 + seed % 4) for seed in range(30)),
        *(
            f"{generate_text(200 + i, 30 + i)} {passage} {generate_text(300 + i, 20)}"
            for i in range(12)
        ),
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "one",
            "ONE",
            "one two three",
            "É é\u00a0x \u2028 \x00 😀",
        ),
        *(
            "word " * 400,
            "word " * 90,
            "a" * 5000,
            "a" * 5000 + "b",
            "ab" * 70,
            base.upper(),
            base.replace(" ", "\t "),
        ),
        generate_text(3, 40_000, 4000) + "\r\n" + passage,
        f"{generate_text(4, 70)}\n{BENCHMARK_QUESTION.replace(' ', ', ')}",
        f"{generate_text(5, 70)} WHO'S there; no id",
        " ".join(f"{word}###" for word in generate_text(6, 80).split()),
        f"😀 token = \"{'0f3a9c1b' * 4}\" and PassWord:hunter22, secret=short token:token:abcdefg",
        f"AKIA{'Q7' * 8} AKIASHORT apikey'  =  'a+b/c=d.e {'e' * 23} {'é' * 3}{'d' * 24} ſecret=abcdefgh",
    ]


def write_corpus(
    output_dir: Path, texts: list[str | None], odd_rows: bool = True
) -> str:
    """Write the documents, labels and benchmark tables. IDs are unordered and may be negative or exceed 32 bits."""
    doc_ids = Random(0).sample([*range(-20, len(texts)), 2**40, 2**62], len(texts))
    languages = ("en", "en", None)
    sources = ("big", "big", "big", "Zed", "éa", "", None)
    rows = [
        dict(
            zip(
                DOCUMENT_SCHEMA,
                (
                    doc_id,
                    text,
                    languages[i % 3],
                    sources[i % 7],
                    text and len(text) or None,
                ),
            )
        )
        for i, (doc_id, text) in enumerate(zip(doc_ids, texts))
    ]
    if rows and odd_rows:
        rows += [
            rows[0],
            rows[0],
            rows[75],
            rows[1] | {"text": None},
            rows[2] | {"doc_id": None},
            {},
        ]
    rows = [row | dict.fromkeys(CONFLICTING_COLUMNS, "extra") for row in rows]
    labels = [
        {"doc_id": doc_id, "quality": (1, 1, 0, None)[doc_id % 4]} for doc_id in doc_ids
    ]
    items = [
        {"item_id": item_id, "text": text} for item_id, text in BENCHMARK_ITEMS if texts
    ]
    tables = {
        "documents": (
            rows,
            DOCUMENT_SCHEMA | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
        ),
        "labels": (
            labels + labels[:3] + [{"quality": 1}] * bool(texts),
            {"doc_id": pa.int64(), "quality": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (records, schema) in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(records[part::3], pa.schema(schema))
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_documents(data_dir: str) -> dict[int, dict]:
    """Return one row per non-null ``doc_id``, keeping the lexicographically greatest text."""
    rows = sorted(
        read_parquet_rows(data_dir, "documents"),
        key=lambda row: (row["text"] is not None, row["text"] or ""),
    )
    return {row["doc_id"]: row for row in rows if row["doc_id"] is not None}


def create_docs_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
