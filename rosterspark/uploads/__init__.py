"""Bulk roster exports from the raw files uploaded by many small districts.

``uploads`` has one row per uploaded folder: ``upload_id, district_code, profile_name, received_at``.
``files`` has one row per uploaded file: ``file_id, upload_id, file_name, file_bytes``.
"""
