"""Column expressions shared by the operators: money, months, labels and bins."""

from ordermart.functions.money import cents, mean_money, money_sum, round_half_even, units_sum
from ordermart.functions.months import future_month, month_key
from ordermart.functions.labels import count_label, cents_label, dollars_label, growth_label
from ordermart.functions.binning import equal_width_bin

__all__ = [
    "cents",
    "mean_money",
    "money_sum",
    "round_half_even",
    "units_sum",
    "future_month",
    "month_key",
    "count_label",
    "cents_label",
    "dollars_label",
    "growth_label",
    "equal_width_bin",
]
