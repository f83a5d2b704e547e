"""Building blocks shared by the price, news and filings operators."""
