"""formweave: Spark jobs for longitudinal study forms.

The library loads questionnaire exports from the study's capture systems
(a JSON form system, per-form CSV files and cognitive-test exports) into one
long table of cells, measures how complete every form is, derives each
participant's recruitment, withdrawal and visit progress, computes cognition,
biospecimen and medication-exposure metrics, and publishes wide,
per-participant and date-shifted extracts.

Every operator is a function from DataFrames to a DataFrame; only the modules
in ``formweave.sources`` and the sink helpers read or write storage.
"""

__all__ = ["session"]
