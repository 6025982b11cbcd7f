from vitrine.sources.csv import header_lines
from vitrine.sources.landing import validate_source_files


def _large_file(folder):
    with open(folder / "large.csv", "w") as file:
        file.write("Object ID,Title\n")
        file.truncate(3 << 30)  # more than one value can hold; takes no space on disk


def test_headers_of_large_files(spark, tmp_path):
    _large_file(tmp_path)
    (tmp_path / "a b.csv").write_text("\ufeffObject ID,Title\r\n1,é\n", encoding="utf-8")
    found = {r["file"].rsplit("/", 1)[1]: r["header"] for r in header_lines(spark, str(tmp_path)).collect()}
    assert found == {"a b.csv": "Object ID,Title", "large.csv": "Object ID,Title"}


def test_verdicts_on_large_files(spark, tmp_path):
    _large_file(tmp_path)
    verdicts = validate_source_files(spark, str(tmp_path), ["large.csv", "none.csv"]).collect()
    assert {tuple(r) for r in verdicts} == {("large.csv", 3 << 30, "ok"), ("none.csv", None, "missing")}
