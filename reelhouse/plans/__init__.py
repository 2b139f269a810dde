"""Named queries and jobs over a catalog folder.

Every public function here takes a ``SparkSession`` and the folder holding the
catalog's tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
change tables never write into that folder; they write new table versions under a
fresh work folder inside the session's checkpoint directory (see
``reelhouse.sources.catalog``) and return the result as read back from there.
"""

import datetime as dt

# Defaults for the parameters that replace the wall clock.
AS_OF = dt.date(2027, 1, 1)
RUN_TS = dt.datetime(2027, 1, 1, 3, 0, 0)
