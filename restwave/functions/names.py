"""Keys from landed file names.

File names are the only source of recording keys. A name is valid only when it
matches the pattern exactly; anything else is quarantined by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event files: sub-<digits>_ses-<digits>_task-<letters>_recording-<signal>_physio.tsv
EVENT_NAME_PATTERN = r"^sub-([0-9]+)_ses-([0-9]+)_task-([A-Za-z]+)_recording-([a-z]+)_physio\.tsv\z"

# Scanner confound files: sub-<digits>_ses-<digits>_task-<letters>_desc-confounds_regressors.tsv
FRAME_NAME_PATTERN = r"^sub-([0-9]+)_ses-([0-9]+)_task-([A-Za-z]+)_desc-confounds_regressors\.tsv\z"


def _match(name: Column, pattern: str, n_groups: int) -> Column:
    """The groups of ``pattern`` in ``name`` with a space between them, NULL where it does not match.

    Groups hold letters and digits only, and a matching name never equals its replacement.
    """
    found = F.regexp_replace(name, pattern, " ".join(f"${i + 1}" for i in range(n_groups)))
    return F.nullif(found, name)


def _word(match: Column, i: int) -> Column:
    return F.split_part(match, F.lit(" "), F.lit(i))


def event_match(name: Column) -> Column:
    """What ``event_match_keys`` reads the keys from, NULL when invalid."""
    return _match(name, EVENT_NAME_PATTERN, 4)


def event_match_keys(match: Column) -> dict[str, Column]:
    return {
        "id": _word(match, 1).try_cast("bigint"),
        "session": _word(match, 2).try_cast("int"),
        "task": _word(match, 3),
        "recording": _word(match, 4),
    }


def event_name_keys(name: Column) -> dict[str, Column]:
    """id, session, task and recording word of an event file name (NULL when invalid)."""
    return event_match_keys(event_match(name))


def frame_match(name: Column) -> Column:
    """What ``frame_match_keys`` reads the keys from, NULL when invalid."""
    return _match(name, FRAME_NAME_PATTERN, 3)


def frame_match_keys(match: Column) -> dict[str, Column]:
    return {
        "id": _word(match, 1).try_cast("bigint"),
        "scan_session": _word(match, 2).try_cast("int"),
        "task": _word(match, 3),
    }


def frame_name_keys(name: Column) -> dict[str, Column]:
    """id, scanner session and task of a confound file name (NULL when invalid)."""
    return frame_match_keys(frame_match(name))


def once(value: Column) -> Column:
    """``value`` as a generated column: computed once per row, however often later steps or filters refer to it."""
    return F.explode(F.array(value))
