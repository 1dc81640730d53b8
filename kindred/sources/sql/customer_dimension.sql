SELECT CustomerKey, Source, SourceSystemID, CustomerName, CustomerPhone FROM dim_customers
