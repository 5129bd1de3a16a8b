"""Splitting a daily series into waves."""

from __future__ import annotations

import numpy as np


def smoothed(values: np.ndarray, reach: int = 3) -> np.ndarray:
    """Mean of the known values from ``reach`` days before to ``reach`` days
    after each day; 0 where none is known."""
    known = ~np.isnan(values)
    window = np.ones(2 * reach + 1)
    sums = np.convolve(np.where(known, values, 0.0), window)[reach:reach + len(values)]
    counts = np.convolve(known, window)[reach:reach + len(values)]
    return sums / np.maximum(counts, 1)


def troughs_between(level: np.ndarray, drop: float, least: float) -> tuple[list[int], bool]:
    """First day of the lowest level between each two waves, and whether the
    last wave has not come down yet.

    The series is followed from turn to turn: a fall counts once the level is
    ``drop`` of the last peak below it, a rise once it reaches 1 / (1 - drop)
    times the last trough, and both must span ``least`` of the highest level."""
    margin, found = least * level.max(), []
    rising, turn = True, 0                  # the highest or lowest day since the last turn
    for day, value in enumerate(level):
        at = level[turn]
        if (value > at) if rising else (value < at):
            turn = day
        elif rising and value <= min(at * (1 - drop), at - margin):
            rising, turn = False, day
        elif not rising and value >= max(at / (1 - drop), at + margin):
            found.append(turn)
            rising, turn = True, day
    return found, rising


def split_waves(level: np.ndarray, has_cases: np.ndarray, drop: float,
                least: float) -> list[tuple[int, int, int, int, bool]]:
    """For each wave: its first day with cases, peak, last day with cases, the
    day before which the next wave starts, and whether it is still high."""
    if not has_cases.any():
        return []
    troughs, rising = troughs_between(level, drop, least)
    days = np.flatnonzero(has_cases)
    # A wave starts with the first case behind the trough before it.
    starts = np.unique([days[0]] + [days[days > trough][0] for trough in troughs if trough < days[-1]])
    stops = np.append(starts[1:], len(level))
    return [(int(start), int(start + level[start:stop].argmax()), int(days[days < stop][-1]), int(stop),
             bool(rising and stop == len(level))) for start, stop in zip(starts, stops)]
