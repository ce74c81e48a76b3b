"""Small test corpora, shared helpers and naive reference implementations. All texts are synthetic."""

import re
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "no\xa0break wide\u3000space zero\u200bwidth next\x85line unit\x1fseparator",
    "Ünïcödé İ ΟΔΟΣ 한글 😀 e\u0301 \x00 nul",
    "\n\nleading and trailing \r\n",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def generate_prose(rng, n_words):
    """Generate sentences of synthetic words, up to four sentences per line."""
    syllables = "ba ne ri to lu sha men dor wi ka the and on es".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def create_documents_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(3)


def collect_sorted(df, column="doc_id"):
    return sorted(df.collect(), key=lambda row: row[column])


def write_table(data_dir, name, rows, schema):
    pq.write_table(
        create_arrow_table(rows, StructType.fromDDL(schema)),
        f"{data_dir}/{name}.parquet",
    )
    return str(data_dir)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def reference_component_ids(adjacency):
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    component_ids = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node].nonzero()[0])
    return [component_ids[node] for node in range(len(adjacency))]


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
