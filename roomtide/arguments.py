"""Validation helpers for job arguments."""

from collections.abc import Iterable, Sequence


def validate_choices[T](
    arg_name: str, choices: Iterable[T], allowed: Sequence[T]
) -> tuple[T, ...]:
    """Return the distinct choices. Raise ``ValueError`` if empty or any value is not allowed."""
    selected = tuple(dict.fromkeys(choices))
    if not selected or any(choice not in allowed for choice in selected):
        raise ValueError(
            f"{arg_name} must be one or more of {list(allowed)}, got {list(selected)}"
        )
    return selected


def validate_periods(days: Iterable[int]) -> tuple[int, ...]:
    """Return the sorted distinct periods. Raise ``ValueError`` if empty or any is not positive."""
    periods = tuple(sorted(set(days)))
    if not periods or periods[0] <= 0:
        raise ValueError(
            f"periods must be positive numbers of days, got {list(periods)}"
        )
    return periods
