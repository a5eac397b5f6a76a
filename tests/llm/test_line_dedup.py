import random

from spotgrid.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from spotgrid.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from spotgrid.sources.tables import table_path
from tests.builders import make_df, write_file
from tests.comparison import assert_rows, connect
from tests.llm.builders import make_edge_case_texts, documents, add_extra_columns


def assert_query_matches_sql(spark, data_dir: str) -> None:
    conn = connect(data_dir)
    conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    expected = conn.sql(DEDUPLICATED_LINES_SQL).fetchall()
    assert any(n_removed for *_, n_removed in expected)
    assert_rows(deduplicated_lines(spark, data_dir), expected)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
        (2, "x\na\nb\n\nc\nd\n\ny", "x\n\ny", 5),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", 0),
        (4, "p\nq\nr\np\nq\nr", "p\nq\nr", 3),
        (5, "\n\n\n\n", "\n\n\n\n", 0),
        (6, None, None, 0),
        (None, "p\nq\nr\n", "", 3),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    assert_rows(
        deduplicate_lines(docs_df).drop("n_lines"),
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert_rows(
        remove_repeated_lines(docs_df),
        add_extra_columns([(case[0], case[2]) for case in cases[:-1]]),
    )


def test_updates_n_chars_only_when_lines_are_removed(spark):
    docs_df = make_df(
        spark,
        [(1, "a\nb\nc", 99), (2, "é\na\nb\nc", 7)],
        "doc_id INT, text STRING, n_chars BIGINT",
    )
    assert remove_repeated_lines(docs_df).dtypes == docs_df.dtypes
    assert_rows(remove_repeated_lines(docs_df), [(1, "a\nb\nc", 99), (2, "é", 1)])


def test_skewed_windows_and_edge_cases_without_broadcast(spark, tmp_path, tiny_limits):
    rng = random.Random(4)
    texts = [
        "\n".join(rng.choices(["a", "a", "b", "c ", " ", "d\r"], k=rng.randrange(12)))
        for _ in range(200)
    ]
    rows = list(enumerate([*texts, *make_edge_case_texts(), "same\n" * 3000]))
    write_file(tmp_path / "documents.parquet", rows, "doc_id BIGINT, text STRING")
    assert_query_matches_sql(spark, str(tmp_path))


def test_empty_input(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])


def test_query_matches_sql_on_sample_data(spark, medium_dir):
    assert_query_matches_sql(spark, medium_dir)
