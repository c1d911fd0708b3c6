"""Helpers for inspecting shuffles and sorts in recorded query plans."""

import re


def shuffle_partition_counts(key: str, plans: list[str]) -> list[int]:
    """Return the partition count of each shuffle whose first partitioning column is ``key``."""
    return [
        int(n)
        for n in re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", "".join(plans))
    ]


def sorts_before_writing(path_pattern: str, plans: list[str]) -> list[bool]:
    """Return whether a sort directly precedes each write to a path matching ``path_pattern``."""
    write_plans = [
        plan
        for plan in plans
        if re.search(rf"Arguments: file:[^,]*{path_pattern}", plan)
    ]
    return [
        bool(re.search(r"WriteFiles \(\d+\)\s+\+- (\* )?Sort ", plan))
        for plan in write_plans
    ]
