-- uses: vm_samples
SELECT * EXCLUDE (msg_offset) FROM vm_samples
