from pathlib import Path

from foliomart.operators.rows import create_literal_df
from foliomart.sources.whole_files import write_whole_files

LINES_SCHEMA = "name STRING, line_no BIGINT, text STRING"


def read_file_contents(root: Path) -> dict[str, str]:
    return {str(path.relative_to(root)): path.read_text() for path in root.glob("*/*")}


def test_large_group_is_sorted_across_tasks_and_merged_into_one_file(
    spark, tmp_path, monkeypatch
):
    parts_dir = tmp_path / "parts"
    output_dir = tmp_path / "out"
    monkeypatch.setattr(
        "foliomart.sources.whole_files.scratch_path", lambda *_: str(parts_dir)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1000")
    lines_df = session.range(30_000, 0, -1).selectExpr(
        "if(id = 1, 'small', 'desk é/a 100%.csv') AS name",
        "id AS line_no",
        "string(id) AS text",
    )
    write_whole_files(lines_df, "name", str(output_dir), "all.txt")
    assert read_file_contents(output_dir) == {
        "name=small/all.txt": "1\n",
        "name=desk é%2Fa 100%25.csv/all.txt": "".join(
            f"{n}\n" for n in range(2, 30_001)
        ),
    }
    assert (
        len({path.name.split("-")[1] for path in parts_dir.glob("name=desk*/part-*")})
        == 12
    )


def test_overwriting_one_file_preserves_other_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    for rows in (
        [],
        [("a", 1, "old"), ("b", 1, "kept")],
        [("a", 2, ""), ("a", 1, "new")],
    ):
        write_whole_files(
            create_literal_df(spark, rows, LINES_SCHEMA),
            "name",
            str(output_dir),
            "all.txt",
        )
        assert output_dir.is_dir()
    assert read_file_contents(output_dir) == {
        "name=a/all.txt": "new\n\n",
        "name=b/all.txt": "kept\n",
    }
