"""Test the corpus job CLI and the reuse of saved models on other documents."""

import pytest

from reelwise.llm.cli import COMMANDS, build_parser, main
from reelwise.llm.lm_scoring import MaskedModel, TrainingSchedule
from reelwise.runtime import create_small_dataframe
from tests.llm.building import collect_by_doc_id, make_corpus_df, generate_prose


@pytest.mark.parametrize("command", COMMANDS)
def test_commands_require_only_input_and_output_paths(command):
    args = build_parser().parse_args([command, "--data-dir", "in", "--result", "out"])
    assert (args.data_dir, args.result) == ("in", "out")
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--result", "out"])


def test_existing_output_path_fails_fast(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["quality", "--data-dir", f"{tmp_path}/absent", "--result", str(tmp_path)])


def test_licenses_command_reads_files_table(spark, tmp_path):
    rows = [
        (1, "a/LICENSE", "Licensed under the MIT License."),
        (2, "a/b/notes.txt", "Notes."),
    ]
    files = create_small_dataframe(
        spark, rows, "doc_id bigint, path string, text string"
    )
    files.write.parquet(f"{tmp_path}/files.parquet")
    main(["licenses", "--data-dir", str(tmp_path), "--result", f"{tmp_path}/out"])
    notes_row = collect_by_doc_id(spark.read.parquet(f"{tmp_path}/out"))[2]
    assert (notes_row.license, notes_row.declared_in) == ("MIT", "a/LICENSE")


@pytest.mark.parametrize(
    ("command", "column"), [("toxicity", "score"), ("likelihood", "log_likelihood")]
)
def test_saved_model_scores_later_batch_consistently(
    spark, site, tmp_path, command, column
):
    def run_scoring(data_dir: str, output_name: str) -> dict:
        model_args = ["--model-dir", f"{tmp_path}/model"]
        main(
            [
                command,
                "--data-dir",
                data_dir,
                *model_args,
                "--result",
                f"{tmp_path}/{output_name}",
            ]
        )
        return dict(
            spark.read.parquet(f"{tmp_path}/{output_name}")
            .select("doc_id", column)
            .collect()
        )

    later_batch = spark.read.parquet(f"{site}/documents.parquet").filter(
        "doc_id % 2 = 0"
    )
    later_batch.write.parquet(f"{tmp_path}/later/documents.parquet")
    first_scores = run_scoring(site, "first")
    later_scores = run_scoring(f"{tmp_path}/later", "second")
    assert later_scores == pytest.approx(
        {doc_id: first_scores[doc_id] for doc_id in first_scores if doc_id % 2 == 0}
    )


@pytest.mark.parametrize(
    "texts", [[], [generate_prose(900, seed) for seed in (1, 2)]], ids=len
)
def test_saved_language_model_preserves_rare_tokens(spark, tmp_path, texts):
    schedule = TrainingSchedule(stage_ends=(1.0,), min_steps=2)
    model = MaskedModel.train(
        make_corpus_df(spark, texts * 2), schedule=schedule, max_broadcast=0
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = MaskedModel.load(spark, f"{tmp_path}/model")
    assert sorted(loaded.vocabulary.rare.collect()) == sorted(
        model.vocabulary.rare.collect()
    )
    assert loaded.vocabulary.rare.isEmpty() == (not texts)
    with pytest.raises(ValueError, match="needs documents"):
        loaded.score()
