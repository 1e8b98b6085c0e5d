import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus_data import create_documents_df, generate_text
from zoneplan.llm import queries
from zoneplan.llm.language import LanguageModel, identify_languages, train_languages
from zoneplan.llm.model_files import save_model
from zoneplan.llm.quality import QualityModel, score_quality, train_quality
from zoneplan.llm.toxicity import ToxicityModel, score_toxicity, train_on_documents

# Synthetic data: every third text contains an invented toxic word and has a different language label.
ROWS = [
    (
        (n, generate_text(n, 20), "aa")
        if n % 3
        else (n, f"{generate_text(n, 9)} grobber {generate_text(-n, 9)}", "bb")
    )
    for n in range(150)
]
CLASSIFIERS = {
    LanguageModel: (
        lambda docs: train_languages(docs, queries.piece_model()),
        identify_languages,
    ),
    QualityModel: (
        lambda docs: train_quality(docs, docs.filter("lang = 'aa'")),
        score_quality,
    ),
    ToxicityModel: (
        lambda docs: train_on_documents(
            docs, docs.selectExpr("doc_id", "int(lang = 'bb') toxic")
        ),
        score_toxicity,
    ),
}


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, kind):
    docs = create_documents_df(spark, ROWS, "doc_id BIGINT, text STRING, lang STRING")
    path = f"{tmp_path}/m"
    train, score = CLASSIFIERS[kind]
    (model := train(docs)).save(spark, path)
    expected = score(docs, model).collect()
    assert len({row.score for row in expected}) > 1
    assert_same_rows(score(docs, kind.load(spark, path)), expected)
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_load_rejects_wrong_model_type(spark, tmp_path):
    save_model(spark, f"{tmp_path}/m", "toxicity", bias=0.5)
    with pytest.raises(ValueError, match="of toxicity, not of quality"):
        QualityModel.load(spark, f"{tmp_path}/m")
