"""Column expressions for probabilities and log loss."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, floor, greatest, least, lit, log, when

# Clip probabilities this far from 0 and 1 so a confident misprediction still has a finite loss.
CLIP_EPSILON = 1e-15


def sigmoid(margin: Column) -> Column:
    """Convert a binary classifier's margin to the probability of the positive class."""
    return 1.0 / (1.0 + exp(-margin))


def label_probability(label: Column, score: Column) -> Column:
    """Return the predicted probability of `label` (0 or 1), where `score` is that of class 1."""
    return when(label == 1, score).when(label == 0, 1.0 - score)


def clipped_log_loss(probability: Column) -> Column:
    """Return the negative log of the clipped probability, or null for null input."""
    clipped = least(greatest(probability, lit(CLIP_EPSILON)), lit(1 - CLIP_EPSILON))
    return when(probability.isNotNull(), -log(clipped))


def score_band(score: Column, num_bands: int) -> Column:
    """Bucket the score into `num_bands` equal-width bands over [0, 1]. The last band includes 1."""
    return least(floor(score * num_bands), lit(num_bands - 1)).cast("int")
