"""Jobs started on text files write the folders a user names."""

import pytest

from edgeweave.textjobs import arguments, run

LINES = ["1,2", "3,2", "4,2", "1,3", "2,3", "2,1", "5,4", "no edge", "1,2,3", "x,2"]


@pytest.fixture()
def edge_file(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("\n".join(LINES) + "\n")
    return str(path)


def stored_lines(spark, folder):
    return sorted(r[0] for r in spark.read.text(str(folder)).collect())


def test_follower_counts_of_a_text_file(spark, edge_file, tmp_path):
    out = tmp_path / "counts"
    run(spark, arguments(["follower-counts", edge_file, str(out)]))
    assert stored_lines(spark, out) == ["1,1", "2,3", "3,2", "4,1"]
    with pytest.raises(FileExistsError):
        run(spark, arguments(["follower-counts", edge_file, str(out)]))


@pytest.mark.parametrize("job,options", [("kmeans", ["--k", "2"]), ("pagerank", [])])
def test_a_run_ended_early_resumes_to_the_same_result(spark, edge_file, tmp_path, job, options):
    def rows(name, *more):
        found = run(spark, arguments([job, edge_file, str(tmp_path / name), *options, *more]))
        return sorted((r[0], round(r[1], 9)) for r in found.collect())

    whole = rows("whole", "--rounds", "3")
    rows("part", "--rounds", "1")
    assert rows("part", "--rounds", "3", "--resume") == whole


def test_max_filter_and_diameter_take_their_options(spark, edge_file, tmp_path):
    run(spark, arguments(["max-filter", edge_file, str(tmp_path / "low"), "--max-id", "3"]))
    assert stored_lines(spark, tmp_path / "low") == ["1,2", "2,1"]
    run(spark, arguments(["diameter", edge_file, str(tmp_path / "far"), "--sources", "5"]))
    assert stored_lines(spark, tmp_path / "far") == ["3"]   # 5, 4, 2, 1
    with pytest.raises(SystemExit):
        arguments(["diameter", edge_file, "unused", "--resume"])


def test_segments_do_not_depend_on_where_a_run_stopped(spark, edge_file, tmp_path):
    def segments(name, *more):
        found = run(spark, arguments(["segment", edge_file, str(tmp_path / name), "--k", "2", *more]))
        return sorted(map(tuple, found.collect()))

    whole = segments("whole")
    assert [(user, n) for user, n, _, _ in whole] == [(1, 1), (2, 3), (3, 2), (4, 1)]
    for _, n, _, centroid in whole:
        assert abs(n - centroid) == min(abs(n - c) for _, _, _, c in whole)
    run(spark, arguments(["kmeans", edge_file, str(tmp_path / "part"), "--k", "2", "--rounds", "1"]))
    (tmp_path / "part" / "segments").mkdir()  # as a write that was stopped leaves it
    assert segments("part", "--resume") == whole
    assert segments("part", "--resume") == whole
