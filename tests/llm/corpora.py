"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score kept locator row chunk owner digest fingerprint length n_words `_metadata` `a.b`".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows():
    """Return (id, text) pairs covering nulls, blanks, very long text, ties, and duplicate texts, rows and ids."""
    shared_passage = random_text("shared", 30)
    base_text = random_text("story", 200)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "One"),
        (5, "Two WORDS"),
        (6, "Ünïcode stays 臨床 🙂  <|endoftext|> it's  \x1c\x00 done\n\n"),
        (7, base_text),
        (7, base_text),
        (8, base_text.replace(" ", " \n")),
        (-9, base_text + " more"),
        (10, f"{random_text(10, 20)} {shared_passage}\t{random_text(11, 20)}\n"),
        (10, random_text(12, 40)),
        (11, f"  {shared_passage} {random_text(13, 5)} {shared_passage} "),
        (None, f"{random_text(14, 25)} {shared_passage}"),
        (None, None),
        (12, random_text("long", 120_000) + " " + shared_passage),
        (13, "x" * 30_000),
    ]


def documents(spark, rows, clashing=False):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    return (
        docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def write_corpus(spark, output_dir, **tables):
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def run_sql(path, sql):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        return connection.sql(sql).fetchall()
