-- The orders that have a shipment.
-- uses: dated_orders, dated_shipments
FROM dated_orders JOIN dated_shipments USING (order_id)
