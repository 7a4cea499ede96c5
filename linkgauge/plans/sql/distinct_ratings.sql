SELECT DISTINCT device_id, interface_id, rated_mbps FROM dim_interface
