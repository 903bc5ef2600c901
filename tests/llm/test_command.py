import pytest

from subtide.llm.__main__ import main
from tests.llm.corpus import make_documents
from tests.support import rows_of


def test_writes_query_result_to_parquet(spark, tmp_path):
    make_documents(spark, ["Hello world", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_round_trip", str(tmp_path), f"{tmp_path}/out"])
    assert sorted(
        rows_of(spark.read.parquet(f"{tmp_path}/out"), "doc_id", "n_tokens")
    ) == [(0, 2), (1, 0)]


@pytest.mark.parametrize(
    "name, message",
    [("licence_scan", "PATH_NOT_FOUND"), ("token_round_trip", "TOKENIZER_DIR")],
)
def test_missing_input_or_config_exits_with_error_message(
    spark, tmp_path, monkeypatch, name, message
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SystemExit, match=message):
        main([name, str(tmp_path), f"{tmp_path}/out"])
