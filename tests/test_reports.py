"""The stored answers of each study's report equal the analyses run one by one."""

from __future__ import annotations

import pytest

from casebook.jobs import delivery, flights, loyalty
from tests.conftest import data_dir

ANSWERS = {loyalty: 13, delivery: 20, flights: 9}


@pytest.mark.parametrize("study", list(ANSWERS), ids=lambda study: study.__name__.rsplit(".", 1)[-1])
def test_report_stores_every_answer(spark, study):
    folder = data_dir("sf0.001")
    answers = study.report(spark, folder).collect()
    assert len({a.question for a in answers}) == len(answers) == ANSWERS[study]
    for answer in answers:
        stored = spark.table(answer.table_name)
        alone = getattr(study, answer.question)(spark, folder)
        assert stored.columns == alone.columns
        assert stored.count() == alone.count() == answer.row_count, answer.question
        assert stored.exceptAll(alone).isEmpty(), answer.question
