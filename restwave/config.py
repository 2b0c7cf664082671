"""Study constants, kept in one place and passed to operators as parameters."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Signal:
    """One event signal: the table it lands in, its value column and its sampling rate."""

    modality: str
    table: str
    value_column: str
    hz: int
    plausible_lo: float
    plausible_hi: float

    @property
    def window(self) -> int:
        """Samples in the trailing 30-second window."""
        return WINDOW_SECONDS * self.hz


# Trailing window length in seconds, the same for both signals.
WINDOW_SECONDS = 30

# Ticks are reported every window for at most this many windows per recording.
MAX_TICKS = 50

# Event signals: cardiac beats at 100 Hz, respiratory breaths at 25 Hz, with the
# plausible rate ranges (bounds included) used to mask implausible rates.
CARDIAC = Signal("cardiac", "heartbeats", "cardiac", 100, 30.0, 100.0)
RESPIRATORY = Signal("respiratory", "breaths", "respiratory", 25, 7.0, 30.0)
SIGNALS = (CARDIAC, RESPIRATORY)
SIGNAL_BY_MODALITY = {s.modality: s for s in SIGNALS}

# Frame screening: motion flag for descriptives (strictly above), motion filter
# for models (strictly below), histogram range, and the eyes-closed phase boundary.
MOTION_FLAG_LIMIT = 0.2
MOTION_CENSOR_LIMIT = 0.3
HISTOGRAM_UPPER = 1.0
HISTOGRAM_BINS = 30
PHASE_BOUNDARY_FRAME = 150

# Candidate censoring limits for the sensitivity report.
CENSOR_THRESHOLDS = (0.1, 0.2, 0.3, 0.5, 1.0)

# Condition labels by the 0/1 sleepy indicator.
LABEL_FULL_SLEEP = "full sleep"
LABEL_SLEEP_DEPRIVED = "sleep deprived"

# Frame files carry the scanner session; the study session is that number minus 1.
FRAME_SESSION_OFFSET = -1

# The continuous overnight cardiac recording that holds a large share of all beats.
OVERNIGHT_FILE = "sub-800000_ses-2_task-overnight_recording-cardiac_physio.tsv"

# Intervals of at most this many samples count as double triggers.
DOUBLE_TRIGGER_SAMPLES = 5

# Long recordings are cut into blocks of this many samples, so that no single
# recording has to be ordered inside one task. Must be at least two windows.
DEFAULT_BLOCK_SAMPLES = 1 << 20

# Landed lines are spread over enough tasks that each settles about this many.
LINES_PER_TASK = 250_000

# At most so many tasks settle them: up to this number (spark.shuffle.sort.bypassMergeThreshold)
# a task writes its rows straight to their parts, while for more it first holds and sorts them all.
MAX_LINE_TASKS = 200

# Neighbouring lines of a file are kept together in runs of this many.
LINE_RUN = 4096

# Lookup tables (file names, design lists, rejection keys) are broadcast to
# every task only when they hold at most this many rows; larger ones are
# joined with a shuffle, where adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 100_000
