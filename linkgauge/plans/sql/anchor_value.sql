SELECT t.poll_id, t.device_id, t.interface_id, t.in_total, a.poll_ts AS anchor_ts,
    a.in_total AS anchor_in_total, a.out_total AS anchor_out_total,
    coalesce(t.place >= a.place, false) AS from_anchor
FROM accumulated_pairs t
LEFT JOIN (SELECT * FROM accumulated_pairs WHERE reboot_flag AND reboots_so_far = 1) a
    ON t.device_id IS NOT DISTINCT FROM a.device_id
    AND t.interface_id IS NOT DISTINCT FROM a.interface_id
