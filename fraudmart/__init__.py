"""fraudmart: a Spark warehouse load and fraud report for card transactions.

The library turns a bank's raw daily drops (transaction CSV files, terminal and
passport-blacklist workbooks) and three source-system tables (clients,
accounts, cards) into typed staging, fact and dimension tables, and reports
four kinds of suspicious card activity:

1. payments on an expired or blacklisted passport,
2. payments on an expired account,
3. payments on one card in two different cities within an hour,
4. a success followed by three rejections of strictly falling amounts.

Every step is a function from DataFrames to DataFrames; reading and writing
happen only at the edges (``fraudmart.sources`` and ``fraudmart.plans``).
"""

__all__ = ["session"]
