from changeline.streaming.outputs import OUTPUTS, follow_outputs
from conftest import data_dir


def test_batch_that_was_written_but_not_recorded_counts_once(spark, tmp_path):
    base = data_dir("sf0.001")
    whole = sorted(map(tuple, follow_outputs(spark, base, str(tmp_path)).collect()))
    assert len(whole) == len(OUTPUTS) and all(rows > 0 for _, rows, _ in whole)
    for stream, _ in OUTPUTS:
        # As if the stream had stopped just before it recorded its only batch.
        for name in ("0", ".0.crc"):
            (tmp_path / stream.__name__ / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    assert sorted(map(tuple, follow_outputs(spark, base, str(tmp_path)).collect())) == whole
    for stream, _ in OUTPUTS:
        assert (tmp_path / stream.__name__ / "checkpoint" / "commits" / "0").exists()
