-- The rows of each published model.
-- uses: clean_sales, clean_stock, clean_returns, purchase_plan, stock_traffic_light
SELECT model, layer, if(layer = 'mart', 'table', 'view') AS published_as, row_count
FROM (
    SELECT 'clean_sales' AS model, 'staging' AS layer, count(*) AS row_count FROM clean_sales
    UNION ALL SELECT 'clean_stock', 'staging', count(*) FROM clean_stock
    UNION ALL SELECT 'clean_returns', 'staging', count(*) FROM clean_returns
    UNION ALL SELECT 'sales_by_sku', 'intermediate', count(*) FROM sales_by_sku
    UNION ALL SELECT 'stock_by_sku', 'intermediate', count(*) FROM stock_by_sku
    UNION ALL SELECT 'bundle_demand', 'intermediate', count(*) FROM bundle_demand
    UNION ALL SELECT 'recent_demand', 'intermediate', count(*) FROM recent_demand
    UNION ALL SELECT 'monthly_sales', 'intermediate', count(*) FROM monthly_sales
    UNION ALL SELECT 'monthly_baseline', 'intermediate', count(*) FROM monthly_baseline
    UNION ALL SELECT 'seasonal_index', 'intermediate', count(*) FROM seasonal_index
    UNION ALL SELECT 'peak_month', 'intermediate', count(*) FROM peak_month
    UNION ALL SELECT 'planning_base', 'intermediate', count(*) FROM planning_base
    UNION ALL SELECT 'horizon_seasonality', 'intermediate', count(*) FROM horizon_seasonality
    UNION ALL SELECT 'purchase_plan', 'mart', count(*) FROM purchase_plan
    UNION ALL SELECT 'stock_traffic_light', 'mart', count(*) FROM stock_traffic_light)
