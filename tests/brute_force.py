"""Brute-force reference implementations of the detector that compare events pairwise in Python."""

import statistics
from collections import defaultdict

from tests.builders import seconds_since_origin


def group_by_user(events):
    events_by_user = defaultdict(list)
    for event in sorted(events, key=lambda event: event["event_time"]):
        events_by_user[event["user_id"]].append(event)
    return events_by_user


def get_pane_start(event):
    return seconds_since_origin(event["event_time"]) // 10 * 10


def compute_z_score(amount, baseline):
    """Return the z-score, None if the baseline is empty, or 0 if it has no variance."""
    if len(set(baseline)) < 2:
        return 0.0 if baseline else None
    return (amount - statistics.fmean(baseline)) / statistics.stdev(baseline)


def closed_window(event, history):
    end = get_pane_start(event)
    return [
        other["amount"] for other in history if end - 300 <= get_pane_start(other) < end
    ]


def newest_window(event, history):
    earlier = [
        other for other in history if get_pane_start(other) < get_pane_start(event)
    ]
    return [
        other["amount"]
        for other in earlier
        if get_pane_start(other) == get_pane_start(earlier[-1])
    ]


def trailing_window(event, history):
    ages = (
        (event["event_time"] - other["event_time"], other["amount"])
        for other in history
    )
    return [amount for age, amount in ages if 0 < age.total_seconds() <= 300]


def flags(events, get_baseline, forget_flagged=False):
    """Return a (user, event time, amount, z-score) tuple for each outlier."""
    outliers = []
    for user, user_events in group_by_user(events).items():
        history = []
        for event in user_events:
            z_score = compute_z_score(event["amount"], get_baseline(event, history))
            flagged = abs(z_score or 0) > 3
            if flagged:
                outliers.append((user, event["event_time"], event["amount"], z_score))
            if not (flagged and forget_flagged):
                history.append(event)
    return outliers


def compute_sigma_clipped_stats(amounts):
    """Return the clipping iterations, retained and clipped counts, and retained mean and stddev."""
    retained, iterations = amounts, 0
    while len(set(retained)) > 1:
        mean, max_deviation = statistics.fmean(retained), 3 * statistics.stdev(retained)
        inliers = [amount for amount in retained if abs(amount - mean) <= max_deviation]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        iterations,
        len(retained),
        len(amounts) - len(retained),
        statistics.fmean(retained),
        stddev,
    )


def compute_roc_auc(labelled_scores):
    """Return the probability that an outlier scores above a normal event, counting ties as 0.5."""
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
