"""An order-logistics data warehouse with dashboard datasets and a late-delivery model, built on PySpark."""
