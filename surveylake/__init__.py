"""surveylake: a Spark engine for quarterly household labour-survey microdata.

Raw fixed-width releases are decoded into audited Bronze, Silver and Gold
tables; workers are labelled formal or informal; survey-weighted statistics are
computed by demographic group; classifiers are trained, compared and explained
with Spark MLlib.  Every operator is a plain ``DataFrame -> DataFrame`` function
that runs distributed; the jobs in :mod:`surveylake.plans` compose them.
"""

__version__ = "0.1.0"
