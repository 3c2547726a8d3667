"""tradewind: marketplace analytics on Spark.

Raw marketplace exports (orders, item lines, payments, reviews, customers,
products, sellers and a category translation) are loaded into a bronze layer,
cleaned and joined into one order-line table (silver), aggregated into revenue,
customer and seller marts (gold), and queried for KPIs and briefs.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole chain and nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
