"""Jobs and reports, each a function (spark, folder) -> DataFrame, with reference SQL beside them."""
