"""Data quality: table assertions, feed reports and the load audit."""
