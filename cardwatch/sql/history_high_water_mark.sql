SELECT hwm FROM hwm
