"""Test that the corpus stages use little memory outside the JVM heap. All texts are synthetic."""

import subprocess
import sys
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boursekit.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    limited_batches,
)

# Runs a `map_texts` task in a fresh process. Its last allocation stays live, as if cached, and pins the freed heap blocks.
TASK_SCRIPT = """
import re
import pyarrow as pa
from pathlib import Path
from boursekit.llm import texts

def resident_mb():
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) // 1024

def compute(part):
    kept.append([b"x" * (2**15 + number) for number in range(6000)][-1])
    return part

texts.whole_text, texts.F.arrow_udf = iter, lambda task, returns: task
kept, batches = [], [pa.array(["some text"])]
before = resident_mb()
assert list(texts.map_texts(batches, lambda: compute, "string")) == batches
print(resident_mb() - before)
"""


@pytest.fixture
def unlimited(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield spark
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_task_releases_working_memory():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", TASK_SCRIPT], cwd=Path(corpus_pipeline.__file__).parent
    )
    assert int(retained_mb) < 20


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_limits_arrow_batch_size_for_long_texts(unlimited, tmp_path, name):
    def measure_batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.repeat(texts.nbytes, len(texts))

    pq.write_table(
        pa.table({"item_id": ["a"], "text": ["a question"]}),
        tmp_path / "benchmark.parquet",
    )
    docs_df = unlimited.range(0, 200, numPartitions=1).selectExpr(
        "id AS doc_id", "concat(id, repeat(' word', 10000)) AS text", "'en' AS lang"
    )
    dict(corpus_pipeline.STAGES)[name](unlimited, docs_df.limit(0), str(tmp_path))
    batch_sizes = [
        size
        for (size,) in docs_df.select(
            F.arrow_udf(measure_batch_bytes, "long")("text")
        ).collect()
    ]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 1.1 * BATCH_BYTES


def test_preserves_existing_session_batch_limit(unlimited):
    unlimited.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    with limited_batches(unlimited):
        limit_arrow_batch_size(unlimited)
    assert unlimited.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"


def test_batch_limit_is_unset_after_pipeline_run(unlimited, tmp_path, monkeypatch):
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["some text"]}), tmp_path / "documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("personal_data", corpus_pipeline.stages.mask_personal_data)],
    )
    assert corpus_pipeline.run(unlimited, str(tmp_path)).count() == 1
    assert unlimited.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
