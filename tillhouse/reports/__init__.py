"""Business reports on sales, customers, inventory, fulfilment, stores and e-commerce.

Each module first defines its reports as functions of silver DataFrames, then the jobs that run them
on an archive or a lake.
"""
