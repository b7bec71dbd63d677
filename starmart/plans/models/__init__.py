"""Models of player behaviour, trained and applied on Spark.

Predictive models train only on activity that started before their `as_of` date. The actual outcome
is returned alongside each prediction, so that every run can be evaluated.
"""
