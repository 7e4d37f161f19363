"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names the operators use for their intermediate and output columns.
_CLASHING_NAMES = (
    """a b bundle content count digest guess hash host items key length list node
    offset part place root row rule score spans start word words""".split()
)


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdgklmnoprstuvé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    return df.withColumns({name: F.lit(name) for name in _CLASHING_NAMES})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` sends data to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
