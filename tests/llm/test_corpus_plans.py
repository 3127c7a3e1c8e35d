"""What the text-corpus jobs hold in memory and shuffle, by their plans."""

from __future__ import annotations

import pytest

from threadlens.llm import components, near_duplicates, repeats, token_alignment
from threadlens.llm.repeated_bytes import remove_repeated_bytes
from threadlens.llm.repeated_words import remove_repeated_words

MODULES = (components, near_duplicates, repeats, token_alignment)


@pytest.fixture
def plans(monkeypatch):
    """The optimised plans of all tables that a job writes between its steps."""
    found = []
    for module in MODULES:
        def noted(df, label, write=module.staged):
            found.append(plan_of(df))
            return write(df, label)

        monkeypatch.setattr(module, "staged", noted)
    return found


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan()


def below(plan):
    return [plan.children().apply(i) for i in range(plan.children().size())]


def python_feeds_python(plan, fed=False) -> bool:
    """Whether a task hands rows from one Python function to another, each in a worker of its own."""
    name = plan.nodeName()
    if fed and name in ("MapInArrow", "FlatMapGroupsInArrow"):
        return True
    fed = name == "MapInArrow" or fed and name in ("Union", "Project", "Filter")
    return any(python_feeds_python(child, fed) for child in below(plan))


def joins_texts(plan) -> bool:
    """Whether a join is given whole texts, which it would shuffle."""
    own = plan.nodeName() == "Join" and any("text#" in child.output().toString() for child in below(plan))
    return own or any(joins_texts(child) for child in below(plan))


def made_up(spark):
    """Invented texts that share passages, and one that is cut into ranges."""
    words = [f"w{i}" for i in range(90)]
    rows = [" ".join(words), " ".join(words[:80] + ["end"]), " ".join(words[1:]), "x y " * 20000]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


@pytest.mark.parametrize("job", [
    remove_repeated_words, remove_repeated_bytes,
    lambda docs: token_alignment.tokenise(docs, token_alignment.default_tokenizers())], ids=["words", "bytes", "tokens"])
def test_a_task_needs_one_python_worker(spark, plans, job):
    plans.append(plan_of(job(made_up(spark))))
    assert len(plans) > 1 and not any(map(python_feeds_python, plans))


def test_near_duplicates_shuffle_no_texts(spark, plans):
    near_duplicates.near_duplicates(made_up(spark))
    assert len(plans) > 1 and not any(map(joins_texts, plans))
