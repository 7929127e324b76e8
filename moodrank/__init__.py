"""moodrank: panel mood forecasting and search ranking on Spark.

Two pipelines share this package:

* panel forecasting turns an irregular per-person readings log into a
  regular daily or 3-hour panel, builds lag features, fits pooled and
  per-subject models and scores them by RMSE;
* learning to rank turns hotel-search impressions into cleaned, enriched
  and sampled training sets, fits pointwise, pairwise and listwise rankers
  and scores them by NDCG.

Operators are ``DataFrame -> DataFrame`` functions in :mod:`moodrank.operators`;
end-to-end jobs that read the stored tables live in :mod:`moodrank.plans`.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "models"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python UDFs of this package are shipped with the task, so executors
    # need no separate install of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
