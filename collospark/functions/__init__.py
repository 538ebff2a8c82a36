"""Column expressions: association scores, word tests and text formats."""

from collospark.functions.scores import (
    dice,
    independent_counts,
    joint_probability,
    log_likelihood,
    npmi,
    pmi,
    relative_npmi,
    significant,
    t_score,
)
from collospark.functions.text import (
    ascii_word,
    century_of,
    decade_of,
    hebrew_word,
    java_double_string,
    java_trim,
    period_of,
)

__all__ = [
    "ascii_word", "century_of", "decade_of", "dice", "hebrew_word", "independent_counts",
    "java_double_string", "java_trim", "joint_probability", "log_likelihood", "npmi", "period_of",
    "pmi", "relative_npmi", "significant", "t_score",
]
