"""simlake: storage, export, review and retention jobs for 2-D N-body simulation output.

Every operator is a function from Spark DataFrames to DataFrames.  The raw store holds
run headers, recorded steps and per-step body states; the review catalog holds the final
state of exported runs with derived kinetic energy and angular momentum, reviewers'
scores and an audit log of retention purges.
"""

__version__ = "0.1.0"
