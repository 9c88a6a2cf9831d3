from quipuline import cli
from quipuline.llm import queries
from tests.support import load_rows


def test_cli_discovers_and_runs_corpus_jobs(spark, small_dir, out):
    assert {"near_duplicates", "toxicity_scores"} <= cli.find_jobs(
        [queries]
    ).keys() - cli.find_jobs().keys()
    cli.main(
        ["document_languages", "--data-dir", small_dir, "--result", out], [queries]
    )
    assert spark.read.parquet(out).count() == len(load_rows(small_dir, "documents"))
