SELECT unnest(['users', 'products', 'orders', 'events']) AS collection
