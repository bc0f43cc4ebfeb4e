"""Study parameters and the column and model names shared by all jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

VISITOR = "fullvisitorid"
SESSION_ID = "unique_session_id"
LABEL = "will_buy_on_return_visit"

# Product line fields. Revenue is in micros (millionths of a currency unit).
PRODUCT = "v2productname"
CATEGORY = "v2productcategory"
QUANTITY = "productquantity"
REVENUE = "localproductrevenue"

# Namespace and names of the study's models in the model store.
NAMESPACE = "ecommerce"
BASIC_MODEL = "classification_model"
RICH_MODEL = "classification_model_2"
IMPORTED_MODEL = "imported_rich"

# The share of first visits that marketing can afford to target.
AUDIENCE_SHARE = 0.06

SPLITS = ("train", "eval", "score")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of ``yyyyMMdd`` dates, compared as strings."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if (
            not all(re.fullmatch("[0-9]{8}", day) for day in (self.start, self.end))
            or self.start > self.end
        ):
            raise ValueError(
                f"{self.start!r} to {self.end!r} is not a range of yyyyMMdd days"
            )

    def __contains__(self, day: str) -> bool:
        return self.start <= day <= self.end


@dataclass(frozen=True)
class Windows:
    """Non-overlapping date windows that assign first visits to the train, eval and score splits."""

    train: DateWindow = DateWindow("20160801", "20170430")
    eval: DateWindow = DateWindow("20170501", "20170630")
    score: DateWindow = DateWindow("20170701", "20170801")

    def __post_init__(self) -> None:
        for split_a, split_b in combinations(SPLITS, 2):
            if (
                self[split_a].start in self[split_b]
                or self[split_b].start in self[split_a]
            ):
                raise ValueError(f"the {split_a} and {split_b} windows overlap")

    def __getitem__(self, split: str) -> DateWindow:
        return getattr(self, split)


DEFAULT_WINDOWS = Windows()
