"""The headline model where verdicts to learn from are missing."""

import pytest

from newsflow.operators import evaluate
from newsflow.session import new_work_dir

LABELS = "label_id long, title string, verdict string"


@pytest.mark.parametrize("taught, p_fake", [([], 0.5), ([(1, "harbour wall repaired", "real")], None), ([(1, "moon made of cheese", "fake")], None)])
def test_held_out_titles_are_scored_whatever_there_is_to_learn_from(spark, taught, p_fake):
    from pyspark.ml import PipelineModel

    # Headlines made up for the test.
    held_out = [(0, "moon made of cheese", "fake"), (5, "harbour wall repaired", "real"), (10, None, "real")]
    path = new_work_dir(spark, "model")
    found = {r.label_id: r for r in evaluate.fit_and_score_headlines(spark.createDataFrame(held_out + taught, LABELS), model_path=path).collect()}
    assert found.keys() == {0, 5, 10}
    assert all(0 <= r.p_fake <= 1 and (r.predicted == "FAKE") == (r.p_fake > 0.5) for r in found.values())
    if p_fake is not None:
        assert all(r.p_fake == pytest.approx(p_fake) for r in found.values())
    else:
        like = found[0 if taught[0][2] == "fake" else 5]
        assert like.predicted == taught[0][2].upper()
    assert len(PipelineModel.load(path).stages) == 3
