"""Tasks that write files directly must be safe to retry after a failure at any point."""

import contextlib

from pyspark import TaskContext

from rooftally.llm import files, hash_arrays, queries, warc
from tests.llm.support import documents
from tests.support import assert_rows_equal, write_tables


def test_task_retry_after_write_is_idempotent(spark, tmp_path, monkeypatch):
    pages = [(n, f"http://a.example/{n}", f"page {n % 7}") for n in range(20)]
    docs_df = documents(spark, ((n, html) for n, _, html in pages))
    input_dir = write_tables(spark, tmp_path, pages=pages, documents=docs_df)
    query_fns = queries.archive_round_trip, queries.language_model_scores
    baselines = [query(spark, input_dir).collect() for query in query_fns]
    original_publish = files.published

    @contextlib.contextmanager
    def publish_and_fail_first_attempt(location):
        with original_publish(location) as file:
            yield file
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"failed{location[location.rindex('.') :]}").touch()
            raise OSError("stopped by the test")

    for module in (warc, hash_arrays):
        monkeypatch.setattr(module, "published", publish_and_fail_first_attempt)
    for query, expected in zip(query_fns, baselines):
        assert_rows_equal(query(spark, input_dir), expected)
    assert {path.suffix for path in tmp_path.glob("failed*")} == {".gz", ".arrow"}
