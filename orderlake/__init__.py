"""orderlake: Spark jobs for cloud-product order, ledger and feedback exports.

The package turns raw GBK-encoded comma-separated exports into keyed Parquet
tables, audits what could not be loaded, derives company-by-product-type
ratings from orders, surveys and complaints, and feeds them to MLlib's ALS.
Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["session", "layouts"]
