import os
import tempfile
from pathlib import Path

import pytest

from citylens.session import build_session, ensure_checkpoint_dir
from citylens.sources.warehouse import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, extra={"spark.local.dir": tempfile.mkdtemp(prefix="citylens-local-")})
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="citylens-test-"))
    yield s


@pytest.fixture
def shuffled_by(spark):
    """Bytes that a job adds to the session's local disk: what it shuffles and stores there."""
    def files():
        return {f: f.stat().st_size for f in Path(spark.conf.get("spark.local.dir")).rglob("*") if f.is_file()}

    def measure(job):
        before = files()
        job()
        return sum(size for f, size in files().items() if f not in before)
    return measure


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables with their declared schemas; returns (writer, base folder)."""
    base = str(tmp_path / "warehouse")

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return write, base
