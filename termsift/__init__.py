"""Chi-square term selection on Spark.

Given documents that each carry one category, the library scores every observed
(category, term) pair with a chi-square statistic, keeps the best terms of each
category and formats them as tables or text reports.  Every step is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
vocabulary never has to fit on one machine.
"""

from termsift.profiles import AS_WRITTEN, TEXTBOOK, Profile

__all__ = ["AS_WRITTEN", "TEXTBOOK", "Profile"]
