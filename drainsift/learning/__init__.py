"""Battery drain models trained on Spark."""
