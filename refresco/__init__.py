"""Sales ETL and reporting for soft-drink distribution, built on Spark.

The library loads sales and geography data, cleanses the distributors' raw
sales lines (setting rejected lines aside with a reason), tags each sale with
its region, loads the results, and publishes the sales view that joins every
sale to its department, municipality and product and values it.
"""
