"""Fixed histogram buckets for durations."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmeter.functions.clock import SECOND


@dataclass(frozen=True)
class Buckets:
    """Inclusive upper bounds in seconds, ascending. A final ``+Inf`` bucket is implicit."""

    bounds: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.bounds or list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError(
                f"bucket bounds must be given and rise strictly: {self.bounds}"
            )

    def __len__(self) -> int:
        return len(self.bounds) + 1

    @property
    def names(self) -> list[str]:
        """The values of the ``le`` label."""
        return [f"{bound:.15g}" for bound in self.bounds] + ["+Inf"]

    def index(self, micros_col: str) -> Column:
        """Return the zero-based index of the lowest bucket containing a microsecond duration."""
        branches = " ".join(
            f"when {micros_col} <= {round(bound * SECOND)} then {bucket_index}"
            for bucket_index, bound in enumerate(self.bounds)
        )
        return F.expr(f"case {branches} else {len(self.bounds)} end")


# Bounds of the two built-in histograms, in seconds.
RESPONSE_BUCKETS = Buckets((0.5, 1, 2, 3, 4, 5, 10, 15, 20, 30, 40, 50, 60))
SESSION_BUCKETS = Buckets(
    (10, 60, 300, 600, 900, 1800, 3600, 7200, 10800, 14400, 28800)
)
