"""Parameters for the built-in queries."""

from datetime import datetime, timezone

from rosterlink.functions.urls import Site

SITE = Site(root="https://joueurs.example", search_path="/recherche?query=")
RUN_TIME = datetime(2025, 1, 8, 12, tzinfo=timezone.utc)

# Reports received at or after this time form the second load of an incremental consolidation.
SECOND_LOAD_FROM = datetime(2024, 12, 1, tzinfo=timezone.utc)
# The initial run populates a results folder at FIRST_RUN_TIME from earlier data. The rerun
# processes the rosters modified at or after RERUN_ROSTERS_FROM.
FIRST_RUN_TIME = datetime(2024, 12, 1, tzinfo=timezone.utc)
RERUN_ROSTERS_FROM = datetime(2024, 7, 1, tzinfo=timezone.utc)
# The match classifier is trained on pairs reviewed before this time.
TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)
LOOSE_THRESHOLD = 85
# Worst-case probability that the loose search finds a pair at its similarity threshold.
LOOSE_RECALL = 0.92
