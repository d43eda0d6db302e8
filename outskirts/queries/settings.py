"""Default parameters for the built-in queries."""

from outskirts.parameters import FrequencyTarget

DISTANCE = 0.02
MAX_NEIGHBORS = 10
TOP_K = 5

NUM_CENTERS = 200
NUM_BUCKETS = 16

TARGET = FrequencyTarget(phi=0.07, epsilon=0.06, delta=0.1)
FINE_TARGET = FrequencyTarget(phi=0.07, epsilon=0.005, delta=0.1)
SAMPLE_SIZE = 1000

# Queries that truncate a stream keep the first 80% of its n items, rounded up.
PREFIX_LENGTH = "(4 * n + 4) DIV 5"
