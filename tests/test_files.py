"""Test that a flat directory of raw files is fully listed without holding all names in memory."""

import tracemalloc

from pyarrow import fs

from landloom.sources import files
from tests.support import assert_same_rows


def test_reads_all_files_when_directory_exceeds_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_FILES_PER_TASK", 7)
    contents = {f"{n}.xml": b"x" * n for n in range(23)}
    for name, content in {**contents, ".hidden.xml": b"", "notes.txt": b""}.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "dangling.xml").symlink_to(tmp_path / "nowhere")
    files_df = files.read_files(spark, str(tmp_path), (".xml",))
    result_df = files_df.selectExpr("substring_index(path, '/', -1)", "content")
    assert_same_rows(result_df, contents.items())


def test_directory_listing_does_not_hold_all_names_in_memory(tmp_path):
    n_files, name_length = 2000, 100
    for n in range(n_files):
        (tmp_path / f"{n:0{name_length}}").touch()
    tracemalloc.start()
    try:
        n_listed = sum(
            info.is_file
            for info in files._iter_directory(fs.LocalFileSystem(), str(tmp_path))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_listed == n_files and peak_bytes < n_files * name_length / 4
