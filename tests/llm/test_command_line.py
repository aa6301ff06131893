import pyarrow.parquet as pq
import pytest

from hearthledger.llm.__main__ import main


@pytest.mark.usefixtures("spark")
def test_cli_writes_job_output(data_dir, tmp_path):
    main(
        [
            "shard_manifest",
            "--corpus",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path / "manifest"),
        ]
    )
    assert len(pq.read_table(tmp_path / "manifest")) == len(
        pq.read_table(data_dir / "sf0.001/documents.parquet")
    )
