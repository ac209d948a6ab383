"""Customer credit scoring on Spark.

Derives per-domain features from wide customer tables, fits and applies
random-forest and boosted-tree regressors per domain, evaluates them with
exact precision-recall and ROC metrics, and combines domain scores into one
weighted composite on a nominal 350-850 scale.
"""

__version__ = "0.1.0"
