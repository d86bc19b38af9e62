"""Find possibly compromised subscriber accounts in network session logs, on Spark.

Session log lines from packet switches are tagged with their switch, parsed with
that switch's own date format, rolled up per session, subscriber, start hour and
switch, scored on their upload/download ratio and streaks of flagged hours, and
joined to subscriber, account, plan and client-type data to build the
suspicious-activity report. Every step is a DataFrame-to-DataFrame function.
"""

DEFAULT_THRESHOLD = 0.924
DEFAULT_MIN_STREAK = 1
