"""Tests for the overhead of directories with many small files. All files are synthetic."""

import bz2
import gzip
from pathlib import Path
from guildbook.sources import filesystem
from tests.support import collect_sorted_tuples


def write_uploads(directory: Path, num_files: int) -> list[str]:
    texts = [f"member_name,bio_or_comment\nAnn,bio {i}\n" for i in range(num_files)]
    directory.mkdir(parents=True, exist_ok=True)
    for i, text in enumerate(texts):
        (directory / f"{i:05d}.csv").write_text(text)
    return texts


def test_lists_all_files_without_a_subprocess_per_file(spark, tmp_path):
    for directory in (".", "a/b/c", "a/_d", ".e"):
        write_uploads(tmp_path / directory, 50)
    (tmp_path / "a/empty").mkdir()

    # Hadoop starts a thread to monitor each subprocess, and JVM thread IDs are sequential, so the ID gap bounds the count.
    start_thread_id = spark._jvm.java.lang.Thread().getId()
    files_df = filesystem.list_files_recursive(spark, str(tmp_path))
    assert spark._jvm.java.lang.Thread().getId() - start_thread_id < 50
    assert collect_sorted_tuples(files_df, "value") == sorted(
        (f"file:{path}",) for path in tmp_path.rglob("*.csv")
    )
